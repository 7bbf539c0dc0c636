"""sensorframe: PySpark analytics for hourly air-quality sensor data.

The library cleans a wide reading export and a long instrument status log,
keeps the readings taken while an instrument was healthy, computes daily,
seasonal and hourly statistics and quality-band counts, ranks stations by
faults, fits one calendar regression per forecast job and a calendar forest of
instrument status, and maintains the clean tables from streams and deliveries.
Every operator is a function from DataFrames to a DataFrame; all heavy work is
expressed with the DataFrame API so that Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
