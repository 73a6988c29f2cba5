"""DataFrame operators: summaries, per-group values, documents, masking, diffs and
repeated keys.  Each takes and returns DataFrames and adds no actions of its own
beyond the measured writes documented where they happen."""
