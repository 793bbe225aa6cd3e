"""Mail open and click lists, and engagement metrics for invited members."""
