"""Column expressions: text cleaning and extraction, time parsing and buckets, bounded dictionaries."""
