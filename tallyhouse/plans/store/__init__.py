"""Load, read, validate and update the wide-column table of user orders."""
