"""Text corpus preprocessing for language model training.

All operators handle these edge cases the same way; others are covered in their own docstrings.

* Every row is a separate document, even if its id is null or the row is a duplicate.
* Null text is treated as an empty string. Text is never truncated.
* Operators that add columns overwrite columns of the same name and preserve all others. Operators
  that return a new table ignore any columns other than the specified inputs.
* Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this subpackage.
"""
