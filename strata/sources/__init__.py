"""Raw table schemas, readers and layered storage."""
