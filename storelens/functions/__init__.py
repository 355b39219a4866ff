"""Column-level functions: time, money, change labels, ids, envelopes and JSON lines."""
