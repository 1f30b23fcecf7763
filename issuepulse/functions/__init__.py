"""``Column -> Column`` rules for headline text, time slots and feed JSON."""
