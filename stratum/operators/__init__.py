"""Schema-agnostic DataFrame operators: surrogate keys, slowly changing dimensions, batch fact loads."""
