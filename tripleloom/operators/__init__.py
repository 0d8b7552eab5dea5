"""DataFrame transformations over graphs and solutions."""
