"""nearfolk: a user-based nearest-neighbour recommender built on Spark DataFrames.

The library turns a table of user-item ratings and a movie catalogue into ranked
suggestions: it drops thinly supported movies and users, averages repeated
ratings into cells, measures a distance between users over the movies both rated,
keeps each user's nearest neighbours and scores the movies those neighbours rated.

Every step is a DataFrame -> DataFrame function, so one Spark plan covers all
users (or a table of requested users) and Catalyst chooses the physical strategy.
"""

from nearfolk.operators.prepare import prepare_cells
from nearfolk.plans.recommend import recommend

__all__ = ["prepare_cells", "recommend"]
