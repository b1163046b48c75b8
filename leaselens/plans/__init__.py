"""Named jobs over a folder of tables, and the composed collection cycle."""
