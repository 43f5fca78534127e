WITH lists AS (
    SELECT id, 'abilities' AS list_name, [{'name': e.ability.name, 'amount': e.slot} FOR e IN abilities] AS entries FROM creatures
    UNION ALL SELECT id, 'forms', [{'name': e.name, 'amount': NULL::BIGINT} FOR e IN forms] FROM creatures
    UNION ALL SELECT id, 'held_items', [{'name': e.item.name, 'amount': e.rarity} FOR e IN held_items] FROM creatures
    UNION ALL SELECT id, 'moves', [{'name': e.move.name, 'amount': e.learn_level} FOR e IN moves] FROM creatures
    UNION ALL SELECT id, 'stats', [{'name': e.stat.name, 'amount': e.base_stat} FOR e IN stats] FROM creatures
)
SELECT id, list_name, (generate_subscripts(entries, 1) - 1)::INT AS position,
       unnest(entries).name AS entry_name, unnest(entries).amount AS amount
FROM lists
