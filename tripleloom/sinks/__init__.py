"""Writers for graphs and query results. Each write overwrites the folder's previous contents."""
