"""Reports, listings and bulk-change jobs."""
