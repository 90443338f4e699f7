"""Layer plans: silver and gold builds, merges, refreshes and SQL serving."""
