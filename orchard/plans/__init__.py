"""End-to-end jobs. Each public function takes (spark, table_dir), reads the
raw tables it needs from ``table_dir`` and returns its result DataFrame."""
