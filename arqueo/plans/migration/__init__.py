"""Migration of the three raw legacy files into validated detail tables, a reject log and summary tables."""
