"""Land-registry analytics on Spark: turn zipped shapefiles into parcel, building and district reports."""

__version__ = "0.1.0"
