"""Jobs that prepare text for language-model training.

Each module holds one operator with its own general interface; ``jobs`` binds
the operators to a folder of tables. Nothing outside this package imports it.
"""
