"""Source readers for bulk exports, CSV file drops and JSON feed responses."""
