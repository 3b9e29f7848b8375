"""Schema-validated reads of input tables and atomic writes of results."""
