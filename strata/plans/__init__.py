"""The warehouse: silver and gold models, data tests, profiles and reports."""
