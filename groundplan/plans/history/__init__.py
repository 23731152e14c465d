"""Track building and parcel changes between snapshots."""
