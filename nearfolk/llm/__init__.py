"""Jobs that turn raw documents and conversations into language-model training data.

Each module holds one operator as DataFrame -> DataFrame functions with their
own parameters; ``jobs`` applies them to the stored tables.
"""
