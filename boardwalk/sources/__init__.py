"""Reading landed inputs and stored tables, and writing staged outputs."""
