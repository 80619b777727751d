"""Data quality audits that profile the sources and report what the main job would mask, drop or duplicate."""
