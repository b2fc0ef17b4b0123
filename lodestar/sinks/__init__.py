"""Writers: append by name, staged replace, truncate, SQL scripts and JDBC tables."""
