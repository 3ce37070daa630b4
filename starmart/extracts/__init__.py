"""Simple extracts from the raw tables that also serve as templates for custom jobs."""
