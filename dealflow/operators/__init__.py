"""DataFrame -> DataFrame transformations. None of them collects rows to the driver."""
