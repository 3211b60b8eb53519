"""Source tables, stored tables and views."""
