"""Ad hoc extracts: individual report and audit steps that can each run standalone on a folder of tables.

They help debug unexpected report results and serve as usage examples for each building block.
"""
