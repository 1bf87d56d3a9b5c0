"""Network analysis of each region's trips: hubs, hotspots, service zones and fleet sizing."""
