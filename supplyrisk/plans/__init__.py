"""Jobs: each reads the stored tables from a source folder and runs a query or a whole run."""
