"""Reading raw tables and writing loaded ones."""
