"""Change tracking for files and keyed rows: change feeds, history tables and merge statistics."""
