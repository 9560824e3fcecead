from pedalcast.cli import main

main()
