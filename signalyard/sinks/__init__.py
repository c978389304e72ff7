"""Writers for per-recording tables, multi-recording datasets and incrementally updated tables."""
