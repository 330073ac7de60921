"""End-to-end batch jobs that write their results to a caller-specified output directory."""
