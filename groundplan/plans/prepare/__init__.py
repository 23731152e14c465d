"""Jobs that transform the building and parcel layers into the prepared table."""
