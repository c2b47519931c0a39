"""Operations for preparing language-model training data at corpus scale.

Each module holds one operation with its own interface; :mod:`tallyframe.llm.jobs`
applies them to whole tables. Nothing else in the library imports this package.
"""
