"""Reading and writing tables, topics, landed pages and exports."""
