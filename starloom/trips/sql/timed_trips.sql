-- The clean trips that last more than 0 and at most 240 minutes.
SELECT *, micros / 6e7 AS minutes FROM @trips.clean_trips WHERE micros > 0 AND micros <= 14400000000
