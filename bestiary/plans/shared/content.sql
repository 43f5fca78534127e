to_json({
    'name': name, 'base_experience': base_experience, 'height': height, 'weight': weight, 'is_default': is_default,
    'abilities': abilities, 'forms': forms, 'game_indices': game_indices, 'held_items': held_items, 'moves': moves,
    'past_types': past_types, 'species': species, 'sprites': sprites, 'stats': stats, 'types': types
})::VARCHAR
