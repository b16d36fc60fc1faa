"""Column expressions over names and page text, applied as table jobs."""
