"""Writers: versioned snapshots, keyed merges, document upserts, catalog declarations."""
