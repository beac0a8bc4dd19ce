"""Reading and writing: landed tables, archive files, feed pages, JDBC targets, catalog tables."""
