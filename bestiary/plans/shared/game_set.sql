list_sort(list_distinct(coalesce([entry.version.name FOR entry IN game_indices], [])))
