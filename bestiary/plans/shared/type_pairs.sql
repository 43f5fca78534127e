list_sort(list_distinct(coalesce([
    {'slot': entry.slot, 'name': entry.type.name}
    FOR entry IN types IF entry.slot IS NOT NULL AND entry.type.name IS NOT NULL
], [])))
