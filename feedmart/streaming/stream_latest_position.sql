-- Newest fix of every object once every fix has arrived.
{latest_position_per_track}
