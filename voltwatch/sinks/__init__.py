"""Writers: exported files and stored tables."""
