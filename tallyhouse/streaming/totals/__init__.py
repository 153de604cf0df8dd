"""Running totals of clicks per page and net spend per buyer age."""
