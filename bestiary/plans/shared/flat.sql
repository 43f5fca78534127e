-- The cleaned values of every row of `source`. Going through text gives the shortest decimal form.
listed AS (
    SELECT *, ${shown_name} AS shown, sprites.front_default AS sprite, ${game_set} AS games, ${type_pairs} AS pairs,
           (weight / 10) / nullif((height / 10) * (height / 10), 0) AS exact_bmi,
           weight::DOUBLE / nullif(height::DOUBLE * height, 0) AS exact_raw_bmi
    FROM source
),
slotted AS (
    SELECT *, list_filter(pairs, lambda pair, place: place = 1 OR pairs[place - 1].slot <> pair.slot) AS slots
    FROM listed
),
flat AS (
    SELECT *, slots[1].name AS primary_type, slots[2].name AS secondary_type,
           coalesce(array_to_string([pair.slot || ':' || pair.name FOR pair IN slots], ','), '') AS type_slots,
           coalesce(array_to_string(games, ','), '') AS game_names,
           round(exact_bmi::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS bmi,
           round(exact_raw_bmi::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS raw_bmi
    FROM slotted
)
