"""Transform wide monthly price tables and raw exports into panels, annual prices and snapshots."""
