"""Jobs that load the prepared table into the keyed building and parcel tables."""
