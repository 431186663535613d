"""DataFrame -> DataFrame operators shared by batch replay and streaming."""
