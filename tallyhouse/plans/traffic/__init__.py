"""Reports on page traffic and the spend it drives."""
