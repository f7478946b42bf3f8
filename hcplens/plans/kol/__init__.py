"""Expert (key opinion leader, KOL) events: attendance, sales lift and the peer network."""
