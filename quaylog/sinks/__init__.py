"""Writers for tables, CSV exports and documents."""
