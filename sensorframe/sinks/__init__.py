"""Table and document writers: insert-only keyed tables and published JSON shapes."""
