"""End-to-end batch jobs. Each reads input paths, writes to an output path and reports counts."""
