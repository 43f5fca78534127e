WITH ${flat_creatures}
SELECT id, shown AS name, primary_type, secondary_type, bmi FROM flat WHERE list_has_all(games, ['lanternfen', 'sablewend'])
