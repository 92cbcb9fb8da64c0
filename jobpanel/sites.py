"""Constants for the two source sites, used as parameter defaults by the operators.

The *classifieds* site lists adverts by segment (region, subregion and sector) and includes both vacancies and
job seekers. The *board* is a job board whose adverts include requirements and application counters.
"""

TIME_ZONE = "Africa/Cairo"
COUNTRY = "Egypt"

ADVERT_URL_PREFIX = "https://classifieds.example/en/ad/"
MENU_URL_PREFIX = "https://classifieds.example/en/jobs-services/"

# The classifieds site identifies job seekers by either this sector or this label.
SEEKER_SECTOR = "Jobs Wanted"
SEEKER_LABEL = "Job Seeker"
