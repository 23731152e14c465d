"""District and parcel reports. A ``.sql`` file next to a report holds the equivalent DuckDB query."""
