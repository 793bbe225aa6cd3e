"""Generic DataFrame operators with no panel-specific logic. All handle data skew, where one key holds most rows."""
