"""Writers: table stores, quarantines, archives, exports and loads."""
