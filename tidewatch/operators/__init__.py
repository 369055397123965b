"""DataFrame -> DataFrame operators. None collects row data to the driver."""
