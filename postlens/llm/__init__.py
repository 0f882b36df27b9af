"""Operators that prepare a text corpus for training language models.

Nothing else in the package imports this subpackage, so it can be omitted from an installation.

Row-wise operators return their input with additional columns, overwriting any input column of the same name.
Operators that compare rows return only their own output columns, keyed by id. All operators read only the columns
they are explicitly given.
"""
