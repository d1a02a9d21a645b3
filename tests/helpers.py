"""Builders of invented daily-summary and station lines for the tests."""

FORMAT = ("%06d %05d  %s  %6.1f %2d  %6.1f %2d  %6.1f %2d  %6.1f %2d  %5.1f %2d  %5.1f %2d  %5.1f  %5.1f  "
          "%6.1f%s %6.1f%s %5.2f%s %5.1f  %s")

HEADER = ("STN--- WBAN   YEARMODA    TEMP       DEWP      SLP        STP       VISIB      WDSP     MXSPD   GUST"
          "    MAX     MIN   PRCP   SNDP   FRSHTT")


def obs_line(usaf=100001, wban=99999, day="20200105", mean=41.5, mean_n=24, dew=35.2, dew_n=24, slp=1013.2,
             slp_n=24, stp=1001.7, stp_n=24, vis=9.9, vis_n=24, wind=5.4, wind_n=24, mxspd=11.1, gust=999.9,
             tmax=48.2, tmax_flag="*", tmin=33.8, tmin_flag=" ", prcp=0.12, prcp_flag="G", snow=999.9,
             frshtt="010000"):
    return FORMAT % (usaf, wban, day, mean, mean_n, dew, dew_n, slp, slp_n, stp, stp_n, vis, vis_n, wind, wind_n,
                     mxspd, gust, tmax, tmax_flag, tmin, tmin_flag, prcp, prcp_flag, snow, frshtt)


STATION_HEADER = '"USAF","WBAN","STATION NAME","CTRY","STATE","ICAO","LAT","LON","ELEV(M)","BEGIN","END"'


def station_line(usaf="100001", wban="99999", name="NORTH RIDGE", ctry="ZZ", state="", icao="", lat="+48.125",
                 lon="-003.500", elev="+0075.0", begin="19900101", end="20201231"):
    fields = [usaf, wban, name, ctry, state, icao, lat, lon, elev, begin, end]
    return ",".join('"' + f.replace('"', '""') + '"' for f in fields)
