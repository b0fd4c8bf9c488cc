"""Writers: worklist exports, weekly tables, dated exports and loads."""
